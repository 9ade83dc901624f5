-- Reference result of normalized_places, in DuckDB SQL over the tables as views of the same name.
WITH s AS (SELECT TRY_CAST(postcode AS INTEGER) AS pc, state, country, property_valuation FROM shoppers WHERE TRY_CAST(postcode AS INTEGER) IS NOT NULL),
c AS (SELECT pc, state, country, property_valuation, COUNT(*) AS n FROM s GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY pc ORDER BY n DESC, state ASC NULLS FIRST, country ASC NULLS FIRST,
                                   property_valuation ASC NULLS FIRST) AS rn FROM c)
SELECT pc AS postcode, state, country, CAST(trunc(property_valuation) AS INTEGER) AS property_valuation FROM r WHERE rn = 1
