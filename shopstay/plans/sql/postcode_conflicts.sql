-- Reference result of postcode_conflicts, in DuckDB SQL over the tables as views of the same name.
WITH s AS (SELECT TRY_CAST(postcode AS INTEGER) AS pc, state, country, property_valuation FROM shoppers WHERE TRY_CAST(postcode AS INTEGER) IS NOT NULL),
c AS (SELECT pc, state, country, property_valuation, COUNT(*) AS n FROM s GROUP BY ALL)
SELECT pc AS postcode, COUNT(*) AS tuples, CAST(SUM(n) AS BIGINT) AS customers FROM c GROUP BY pc HAVING COUNT(*) >= 2
