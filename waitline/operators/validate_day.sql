-- The five day-versus-baseline checks as one issues table.
SELECT * FROM ({check_airport_absent})
UNION ALL
SELECT * FROM ({check_volume_drop})
UNION ALL
SELECT * FROM ({check_checkpoint_dropoff})
UNION ALL
SELECT * FROM ({check_implausible})
UNION ALL
SELECT * FROM ({check_all_null})
