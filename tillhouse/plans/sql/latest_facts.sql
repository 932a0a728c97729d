-- The item fact of the latest item source, with the change that each row comes from.
WITH items AS (SELECT *, change_id AS tag FROM {latest_items}) SELECT * RENAME (tag AS change_id) FROM {facts_of_items}
