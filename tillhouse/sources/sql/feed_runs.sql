-- Run 0 precedes the feed; each delivery then makes one run.
SELECT 0::BIGINT AS run_no, NULL::BIGINT AS batch_no
UNION ALL
SELECT row_number() OVER (ORDER BY batch_no), batch_no FROM (SELECT DISTINCT batch_no FROM order_item_feed)
