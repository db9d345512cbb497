-- A full copy of the hours table, repeats kept.
SELECT * FROM checkpoint_hours
