-- column_catalog_export: statement of the job's result over the source tables (DuckDB).
WITH c AS (SELECT DISTINCT * FROM db_columns),
k AS (SELECT DISTINCT * FROM db_constraints),
pk AS (SELECT DISTINCT table_name, column_name FROM k WHERE constraint_type = 'PRIMARY KEY'),
fk AS (SELECT table_name, column_name, string_agg(DISTINCT foreign_table || '.' || foreign_column, ',' ORDER BY foreign_table || '.' || foreign_column) AS refs
       FROM k WHERE constraint_type = 'FOREIGN KEY' GROUP BY ALL)
SELECT c.table_name, c.column_name, c.ordinal_position AS position,
  upper(c.data_type) || CASE WHEN c.character_maximum_length IS NOT NULL THEN '(' || c.character_maximum_length || ')' ELSE '' END AS type,
  c.is_nullable = 'YES' AS nullable, c.column_default AS "default",
  pk.column_name IS NOT NULL AS primary_key, coalesce(fk.refs, '') AS "references"
FROM c LEFT JOIN pk USING (table_name, column_name) LEFT JOIN fk USING (table_name, column_name)
