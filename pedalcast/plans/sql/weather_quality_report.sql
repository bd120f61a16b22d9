SELECT station, magnitud,
       count(*) // 24 AS sheets,
       count(*) FILTER (fecha IS NULL) // 24 AS undated_sheets,
       count(*) FILTER (fecha IS NOT NULL AND value IS NOT NULL) AS valid_cells,
       count(*) FILTER (fecha IS NOT NULL AND NOT approved) AS flagged_cells,
       count(*) FILTER (fecha IS NOT NULL AND approved AND value IS NULL) AS unreadable_cells
FROM sheet_cells
GROUP BY ALL
