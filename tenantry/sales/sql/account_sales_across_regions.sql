-- The rows of account_sales_global without their numbers, whose order is open.
SELECT month, account_uuid, account_name,
    greatest(sum(transferred), 0)::BIGINT AS upgrades, sum(moved_in)::BIGINT AS new_sales
FROM {{owned_bookings}}
GROUP BY ALL
