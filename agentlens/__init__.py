"""Affiliate and marketing performance reporting on Spark.

Ingests inconsistent back-office exports, resolves agent identities, joins
daily facts with advertising cost and cohort retention and LTV, and builds
the 53-column report per date, platform and agent, with data-quality and
delivery checks alongside.
"""
