"""Settings, header aliases, code tables and the report layout.

Everything that must agree with the upstream back-office exports (header
spellings, channel-name code tables, report column names and order) lives
here as plain data, so operators stay free of literals.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import types as T

# Product label written on every report row.
PRODUCT = "TT产品"

# Fallback exchange rate when a file's region matches no configured region.
DEFAULT_FX_RATE = 6.0

# Header aliases of the shared key columns, in priority order.
KEY_ALIASES: dict[str, tuple[str, ...]] = {
    "report_date": ("日期", "时间", "date", "统计日期", "dt"),
    "agent_name": ("渠道名称", "总代名称", "渠道", "channel", "agent_name", "渠道名", "agent", "channel_name", "代理名称"),
    "agent_id": ("代理ID", "agent_id", "AgentID", "总代ID"),
    "platform": ("盘口", "平台", "platform", "game_platform"),
}

# Header aliases of the advertising cost measures, in priority order.
COST_MEASURE_ALIASES: dict[str, tuple[str, ...]] = {
    "spend": ("消耗", "cost", "花费", "spent"),
    "impressions": ("展示", "impressions"),
    "clicks": ("点击", "clicks"),
    "withdrawals": ("提现金额", "withdrew", "withdrawal"),
}

# Header aliases of the other measures, in priority order.
MEASURE_ALIASES: dict[str, tuple[str, ...]] = {
    "registrations": ("注册人数", "新增注册", "注册"),
    "active_users": ("活跃人数", "活跃"),
    "depositors": ("充值人数", "付费人数"),
    "deposits": ("充值金额", "付费金额", "金额", "总充值"),
    "net_deposit": ("充提差", "充值提现差"),
    "fp_users": ("首充人数", "首充人数（当日）"),
    "fp_amount": ("首充金额", "首充金额（当日）", "首充付费金额", "当日首充金额"),
    "active_depositors": ("活跃充值人数",),
    "bet_amount": ("投注金额", "总投注额"),
    "win_amount": ("中奖金额", "总中奖额"),
    "bet_count": ("投注次数",),
    "bettors": ("投注人数",),
}
# First-pay users as retention exports call them.
COHORT_USER_ALIASES = ("首充人数", "firstpay_u")

# Header that carries the raw channel name used for promotion tagging.
CHANNEL_NAME_HEADER = "渠道名称"

# Header of the referral-type column in retention exports.
REFERRAL_TYPE_HEADER = "裂变类型"

# Referral type that marks the all-users rows of a retention export.
REFERRAL_ALL = "全部"

# Channel-name code tables: type, media and method codes and their labels.
TYPE_CODES = {"111": "投放", "222": "网红", "333": "群发(短信等)", "444": "外部合作", "555": "任务量(变现)", "666": "私域", "OP": "运营"}
MEDIA_CODES = {"KKK": "FB", "SSS": "快手", "TK": "抖音/TikTok", "TTT": "Twitter", "GGG": "谷歌", "III": "INS", "QQQ": "其他", "WS": "WS", "ZZZ": "群发", "RRR": "bigo"}
METHOD_CODES = {"AAA": "H5", "BBB": "PWA", "CCC": "马甲包", "DDD": "谷歌包", "EEE": "APK", "PPP": "iOS苹果包", "FFF": "小米包"}

# Promotion-method labels and the lower-case keywords that signal them, in output order.
PROMOTION_KEYWORDS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("官方", ("guanfang", "官方")),
    ("投放", ("toufang", "投放")),
    ("短信", ("dx", "duanxin", "短信")),
    ("网红", ("wanghong", "网红")),
    ("自投", ("zitou", "自投")),
)
DEFAULT_PROMOTION = "投放"

# Catalog filters: accepted extensions, tool folders, non-data name fragments.
DATA_EXTENSIONS = ("csv", "xlsx", "xls")
TOOL_FOLDERS = ("chrome_user_data", "cookies", "__pycache__", ".git", "node_modules", ".venv", "venv", ".cursor")
NON_DATA_NAME_PARTS = ("sites.csv", "阈值营收表", "每日总代数据")
PARTIAL_DOWNLOAD_SUFFIXES = (".crdownload", ".tmp", ".download")

# Source kinds by lower-cased file-name substring; the first rule that matches wins.
NAME_KIND_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("ops", ("operation_export",)),
    ("agent", ("agent_report", "代理报表")),
    ("platform", ("platform_report",)),
    ("daily", ("user_daily_export",)),
    ("fpltv", ("ltv",)),
    ("ret_login", ("user_retention_first_login", "登录留存")),
    ("ret_register", ("user_retention_register_user", "注册留存")),
    ("ret_fpay", ("user_retention_first_pay", "付费留存")),
    ("ret_play", ("user_retention_first_play", "下注留存")),
    ("cost", ("阈值", "cost", "ads")),
)

# Header substrings (case-sensitive) used when the file name says nothing.
HEADER_AGENT_KEYS = ("渠道", "总代", "代理", "agent", "channel")
HEADER_AGENT_MEASURES = ("注册", "register", "活跃", "active", "充值", "付费", "pay")
HEADER_FPLTV = ("FPLTV", "首充LTV", "首充ltv")
HEADER_PLATFORM_LTV = ("ltv_d1", "ltv_d3", "ltv_d7", "LTV(D")
HEADER_RETENTION = ("留存", "retention", "D1", "D3", "D7", "D14", "D30")
HEADER_RET_PLAY = ("下注", "投注", "play")
HEADER_RET_FPAY_FIRST = ("首充", "first_pay")
HEADER_RET_FPAY_PAY = ("付费", "充值")
HEADER_RET_LOGIN = ("首登", "登录", "login")
HEADER_COST = ("消耗", "展示", "点击", "spend", "cost", "impression", "click")
HEADER_DAILY = ("首充人数", "首充金额", "firstpay")

RETENTION_KINDS = ("ret_login", "ret_play", "ret_fpay", "ret_register")
# Retention kinds that reach the report, with their column prefixes.
REPORT_RETENTION_KINDS = (("ret_login", "login"), ("ret_play", "play"), ("ret_fpay", "pay"))
# Order in which a single preferred retention history is chosen.
PREFERRED_RETENTION_ORDER = ("ret_fpay", "ret_play", "ret_login", "ret_register")
SNAPSHOT_KINDS = ("fpltv",) + RETENTION_KINDS

RETENTION_AGES = (1, 3, 7, 15, 30)
FPLTV_AGES = (1, 2, 3, 7, 14, 15, 30)
PLATFORM_LTV_AGES = (1, 3, 7, 14, 30)

AGENT_COUNTS = ("registrations", "active_users", "depositors", "fp_users")
AGENT_AMOUNTS = ("deposits", "fp_amount", "withdrawals", "net_deposit")

# Export-task page vocabulary.
TASK_DONE_MARK = "已完成"
RETENTION_TASK_LABELS = ("login", "play", "pay")

# The 53 report columns in order: (name, type, header in the delivered sheet).
REPORT_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("product", "string", "产品"),
    ("platform", "string", "盘口"),
    ("report_date", "date", "日期"),
    ("agent_id", "bigint", "总代号"),
    ("agent_name", "string", "总代名称"),
    ("department", "string", "推广部门"),
    ("promotion_method", "string", "推广方式"),
    ("spend", "double", "消耗"),
    ("impressions", "bigint", "展示"),
    ("clicks", "bigint", "点击"),
    ("cpm", "double", "千展成本crm"),
    ("ctr", "double", "点击率"),
    ("cost_per_registration", "double", "注册成本"),
    ("cost_per_fp", "double", "首充成本"),
    ("cost_per_primary_fp", "double", "一级首充成本"),
    ("registrations", "bigint", "注册人数"),
    ("fp_users", "bigint", "首充人数"),
    ("primary_fp_users", "bigint", "一级首充人数"),
    ("fp_conversion", "double", "首充转化率"),
    ("fp_arppu", "double", "首充arppu"),
    ("fp_roas", "double", "首充roas"),
    ("fp_ltv_d1", "double", "首充当日ltv"),
    ("fp_roi", "double", "首充当日roi"),
    ("fp_net_ratio", "double", "首充充提差比"),
    ("fp_amount", "double", "当日首充金额"),
    ("fp_net_deposit", "double", "首充当日充提差"),
    ("login_ret_d1", "double", "首充次日复登率_偏移"),
    ("login_ret_d3", "double", "首充三日复登率_偏移"),
    ("login_ret_d7", "double", "首充七日复登率_偏移"),
    ("login_ret_d15", "double", "首充十五日复登率_偏移"),
    ("login_ret_d30", "double", "首充三十日复登率_偏移"),
    ("play_ret_d1", "double", "首充次日复投率_偏移"),
    ("play_ret_d3", "double", "首充三日复投率_偏移"),
    ("play_ret_d7", "double", "首充七日复投率_偏移"),
    ("play_ret_d15", "double", "首充十五日复投率_偏移"),
    ("play_ret_d30", "double", "首充三十日复投率_偏移"),
    ("pay_ret_d1", "double", "首充次日复充率_偏移"),
    ("pay_ret_d3", "double", "首充三日复充率_偏移"),
    ("pay_ret_d7", "double", "首充七日复充率_偏移"),
    ("pay_ret_d15", "double", "首充十五日复充率_偏移"),
    ("pay_ret_d30", "double", "首充三十日复充率_偏移"),
    ("fp_ltv_d2", "double", "首充两日ltv_偏移"),
    ("fp_ltv_d3", "double", "首充三日ltv_偏移"),
    ("fp_ltv_d7", "double", "首充七日ltv_偏移"),
    ("fp_ltv_d15", "double", "首充十五日ltv_偏移"),
    ("fp_ltv_d30", "double", "首充三十日ltv_偏移"),
    ("cumulative_roas", "double", "累计roas"),
    ("month_spend", "double", "自然月消耗"),
    ("non_primary_per_fp", "double", "非一级首充人数/首充人数"),
    ("non_primary_per_depositor", "double", "非一级首充人数/充值人数"),
    ("deposits", "double", "充值金额"),
    ("depositors", "bigint", "充值人数"),
    ("net_deposit", "double", "充提差"),
)

REPORT_KEY = ("report_date", "platform", "agent_id")

_SPARK_TYPES = {"string": T.StringType(), "date": T.DateType(), "bigint": T.LongType(), "double": T.DoubleType()}


def report_schema() -> T.StructType:
    """The fixed Spark schema of the report."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t, _ in REPORT_COLUMNS])


@dataclass(frozen=True)
class ReportConfig:
    """Business settings of one report run.

    requested: a report date, or None for the latest agent-report day.
    primary_source: referral type whose first-pay users count as primary.
    retention_scaling: "formula" scales retention by the day's first-pay
        conversion, "retention" leaves it as read.
    withdrawal_estimate: "scale" charges first-pay users their share of
        withdrawals, "zero" charges them none.
    """

    requested: _dt.date | None = None
    primary_source: str = REFERRAL_ALL
    retention_scaling: str = "formula"
    withdrawal_estimate: str = "scale"

    def __post_init__(self) -> None:
        if self.retention_scaling not in ("formula", "retention"):
            raise ValueError(f"retention_scaling must be formula or retention, not {self.retention_scaling!r}")
        if self.withdrawal_estimate not in ("scale", "zero"):
            raise ValueError(f"withdrawal_estimate must be scale or zero, not {self.withdrawal_estimate!r}")
