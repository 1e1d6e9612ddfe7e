-- Completed retention tasks of each task page labelled login, play, pay in page order.
WITH log AS (
    SELECT task_id, site_id, CAST(timezone('UTC', seen_at) AS DATE) AS page_day, position
    FROM export_tasks
    WHERE NOT regexp_matches(task_text, '代理.*报表')
      AND NOT contains(task_text, 'LTV')
      AND contains(task_text, '用户留存')
      AND (contains(task_text, '已完成') OR coalesce(success_badge, false))
)
SELECT task_id, site_id, page_day, position,
       (['login', 'play', 'pay'])[row_number() OVER (PARTITION BY site_id, page_day ORDER BY position, task_id)] AS label
FROM log
