WITH sales AS (
    SELECT 'Region' AS select_grouping, region AS user_selection, month, account_uuid, account_name, new_sales, upgrades
    FROM {{account_sales_by_region}}
    UNION ALL
    SELECT 'Global', 'Global', month, account_uuid, account_name, new_sales, upgrades
    FROM {{account_sales_across_regions}}
)
SELECT select_grouping, user_selection, month, account_uuid, account_name, new_sales, upgrades, id AS goal_id, goal,
    ('0x' || left(md5(id::VARCHAR), 15))::BIGINT AS hash_left,
    ('0x' || right(md5(id::VARCHAR), 15))::BIGINT AS hash_right
FROM sales FULL JOIN (SELECT DISTINCT * FROM desk_sales_goals) USING (select_grouping, user_selection, month)
