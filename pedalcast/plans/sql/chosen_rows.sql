-- The row that stands for each accident.
SELECT * FROM placed_rows WHERE preference = 1
