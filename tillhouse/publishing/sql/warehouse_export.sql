WITH cells AS (
    SELECT 'stored_facts' AS table_name, *
    FROM (SELECT columns(*)::VARCHAR FROM stored_facts) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(*)))
    UNION ALL
    SELECT 'stored_products', *
    FROM (SELECT columns(*)::VARCHAR FROM stored_products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(*)))
    UNION ALL
    SELECT 'stored_customers', *
    FROM (SELECT columns(*)::VARCHAR FROM stored_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(*)))
    UNION ALL
    SELECT 'stored_dates', *
    FROM (SELECT columns(*)::VARCHAR FROM stored_dates) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(*)))
)
SELECT declared.table_name, declared.column_name, count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(DISTINCT if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) AS distinct_count,
    CASE WHEN data_type = 'VARCHAR' THEN coalesce(sum(length(cell)), 0)::BIGINT END AS text_length
FROM information_schema.columns AS declared
LEFT JOIN cells ON cells.table_name = declared.table_name AND cells.column_name = declared.column_name
WHERE declared.table_name IN ('stored_facts', 'stored_products', 'stored_customers', 'stored_dates')
GROUP BY declared.table_name, declared.column_name, data_type
