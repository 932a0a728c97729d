SELECT id AS order_item_key, rule, count(*) AS row_count FROM (
    UNPIVOT (
        SELECT id, shipped_at < created_at AS shipped_before_created,
            delivered_at < shipped_at AS delivered_before_shipped,
            returned_at < delivered_at AS returned_before_delivered,
            delivered_at NOTNULL AND shipped_at IS NULL AS delivered_not_shipped,
            status = 'Returned' AND returned_at IS NULL AS return_without_time,
            returned_at NOTNULL AND coalesce(status, '') != 'Returned' AS return_without_status
        FROM raw_order_items
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME rule VALUE broken
) WHERE broken GROUP BY ALL
