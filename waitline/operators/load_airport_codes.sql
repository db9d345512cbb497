-- The airport list with the unknown marker as empty text in four columns.
SELECT Airport_ID, Airport_Name, Airport_City, Airport_Country,
       CASE WHEN IATA_Code = '\N' THEN '' ELSE IATA_Code END AS IATA_Code,
       CASE WHEN ICAO_Code = '\N' THEN '' ELSE ICAO_Code END AS ICAO_Code,
       Latitude, Longitude, Altitude, Timezone,
       CASE WHEN DST = '\N' THEN '' ELSE DST END AS DST,
       CASE WHEN TZ_db_Timezone = '\N' THEN '' ELSE TZ_db_Timezone END AS TZ_db_Timezone,
       Type, Source
FROM airport_codes
