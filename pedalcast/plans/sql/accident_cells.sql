-- The trimmed cells of both accident layouts.
SELECT nullif(trim(COLUMNS(* EXCLUDE (layout, received_at)), E' \t\n\x0b\f\r'), ''), layout, received_at
FROM (
    SELECT * RENAME (tipo_lesividad AS lesividad), 'old' AS layout FROM accidents_old
    UNION ALL BY NAME
    SELECT *, 'new' AS layout FROM accidents_new
)
