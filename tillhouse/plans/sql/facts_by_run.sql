-- The item fact as a full build would make it in each run.
WITH items AS (SELECT *, run_no AS tag FROM {items_by_run}) SELECT * RENAME (tag AS run_no) FROM {facts_of_items}
