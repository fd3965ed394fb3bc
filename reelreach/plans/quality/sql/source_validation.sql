WITH tables (table_name, column_names, row_count, distinct_rows) AS (
    SELECT 'rental', ['rental_id', 'customer_id', 'inventory_id', 'rental_date', 'last_update'],
           count(*), count(DISTINCT t) FROM rental t
    UNION ALL
    SELECT 'inventory', ['inventory_id', 'film_id'], count(*), count(DISTINCT t) FROM inventory t
    UNION ALL
    SELECT 'film', ['film_id', 'title'], count(*), count(DISTINCT t) FROM film t
    UNION ALL
    SELECT 'film_category', ['film_id', 'category_id'], count(*), count(DISTINCT t) FROM film_category t
    UNION ALL
    SELECT 'category', ['category_id', 'name'], count(*), count(DISTINCT t) FROM category t
    UNION ALL
    SELECT 'film_actor', ['film_id', 'actor_id'], count(*), count(DISTINCT t) FROM film_actor t
    UNION ALL
    SELECT 'actor', ['actor_id', 'first_name', 'last_name'], count(*), count(DISTINCT t) FROM actor t
), cells (table_name, column_name, cell) AS (
    SELECT 'rental', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM rental) ON COLUMNS(*))
    UNION ALL
    SELECT 'inventory', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM inventory) ON COLUMNS(*))
    UNION ALL
    SELECT 'film', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM film) ON COLUMNS(*))
    UNION ALL
    SELECT 'film_category', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM film_category) ON COLUMNS(*))
    UNION ALL
    SELECT 'category', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM category) ON COLUMNS(*))
    UNION ALL
    SELECT 'film_actor', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM film_actor) ON COLUMNS(*))
    UNION ALL
    SELECT 'actor', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM actor) ON COLUMNS(*))
), links (table_name, column_name, parent) AS (
    VALUES ('rental', 'inventory_id', 'inventory'),
           ('inventory', 'film_id', 'film'),
           ('film_category', 'film_id', 'film'),
           ('film_category', 'category_id', 'category'),
           ('film_actor', 'film_id', 'film'),
           ('film_actor', 'actor_id', 'actor')
)
SELECT table_name, column_name, row_count,
       row_count - distinct_rows AS repeated_rows,
       row_count - count(cell) AS null_rows,
       count(DISTINCT cell) AS distinct_values,
       CASE WHEN parent IS NOT NULL THEN count(cell) - count(key_cell) END AS orphan_rows
FROM (SELECT *, unnest(column_names) AS column_name FROM tables)
LEFT JOIN links USING (table_name, column_name)
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN (SELECT DISTINCT * FROM cells) AS keys (key_table, key_column, key_cell)
    ON key_table = parent AND key_column = column_name AND key_cell = cell
GROUP BY table_name, column_name, row_count, distinct_rows, parent
