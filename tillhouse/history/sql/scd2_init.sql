SELECT *, DATE '2026-01-01' AS effective_date, NULL::DATE AS expiry_date, true AS is_current FROM stored_products
