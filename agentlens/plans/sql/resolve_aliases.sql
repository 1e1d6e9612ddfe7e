-- Which header column holds the date, agent name, agent id and platform: the first
-- alias equal to a header name, else the first equal ignoring case (as spelled in the header).
WITH h AS (
    SELECT file_id,
           list_transform(string_split(header, ','), lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS names
    FROM export_files
    WHERE header IS NOT NULL
), resolved AS (
    SELECT file_id,
           coalesce(
               list_filter(['日期', '时间', 'date', '统计日期', 'dt'], lambda a: list_contains(names, a))[1],
               list_filter(list_transform(['日期', '时间', 'date', '统计日期', 'dt'],
                                          lambda a: list_filter(names, lambda n: lower(n) = lower(a))[1]),
                           lambda m: m IS NOT NULL)[1]) AS date_column,
           coalesce(
               list_filter(['渠道名称', '总代名称', '渠道', 'channel', 'agent_name', '渠道名', 'agent', 'channel_name', '代理名称'],
                           lambda a: list_contains(names, a))[1],
               list_filter(list_transform(['渠道名称', '总代名称', '渠道', 'channel', 'agent_name', '渠道名', 'agent', 'channel_name', '代理名称'],
                                          lambda a: list_filter(names, lambda n: lower(n) = lower(a))[1]),
                           lambda m: m IS NOT NULL)[1]) AS name_column,
           coalesce(
               list_filter(['代理ID', 'agent_id', 'AgentID', '总代ID'], lambda a: list_contains(names, a))[1],
               list_filter(list_transform(['代理ID', 'agent_id', 'AgentID', '总代ID'],
                                          lambda a: list_filter(names, lambda n: lower(n) = lower(a))[1]),
                           lambda m: m IS NOT NULL)[1]) AS id_column,
           coalesce(
               list_filter(['盘口', '平台', 'platform', 'game_platform'], lambda a: list_contains(names, a))[1],
               list_filter(list_transform(['盘口', '平台', 'platform', 'game_platform'],
                                          lambda a: list_filter(names, lambda n: lower(n) = lower(a))[1]),
                           lambda m: m IS NOT NULL)[1]) AS platform_column
    FROM h
)
SELECT file_id, date_column, name_column, id_column, platform_column FROM resolved
