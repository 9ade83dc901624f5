-- Reference result of impossible_arrival_dates, in DuckDB SQL over the tables as views of the same name.
SELECT DISTINCT id, year, month, day FROM bookings WHERE CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) IS NULL
