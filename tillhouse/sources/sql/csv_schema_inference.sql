WITH columns AS (
    SELECT file_name, unnest(range(1, 7)) AS place,
        unnest(['order_id', 'customer_id', 'customer_city', 'product_id', 'quantity', 'order_date']) AS column_name
    FROM (SELECT DISTINCT file_name FROM order_csv_lines)
),
cells AS (
    SELECT file_name, column_name, fields[place] AS cell
    FROM columns LEFT JOIN (SELECT * FROM csv_fields WHERE kind = 'order' AND len(fields) = 6) USING (file_name)
),
inferred AS (
    SELECT file_name, column_name,
        CASE
            WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AND count(try_cast(cell AS INT)) = count(cell)
                THEN 'int'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AND count(try_cast(cell AS BIGINT)) = count(cell)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell >= '0001')
                AND count(try_cast(cell AS DATE)) = count(cell) THEN 'date'
            ELSE 'string'
        END AS inferred_type,
        count(cell) AS filled_values
    FROM cells
    GROUP BY ALL
)
SELECT *,
    filled_values > 0 AND CASE column_name
        WHEN 'order_id' THEN inferred_type NOT IN ('int', 'bigint')
        WHEN 'quantity' THEN inferred_type <> 'int'
        WHEN 'order_date' THEN inferred_type <> 'date'
        ELSE false
    END AS drifted
FROM inferred
