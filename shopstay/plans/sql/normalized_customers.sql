-- Reference result of normalized_customers, in DuckDB SQL over the tables as views of the same name.
SELECT customer_id, TRY_CAST(postcode AS INTEGER) AS postcode,
       CASE deceased_indicator WHEN 'Y' THEN TRUE WHEN 'N' THEN FALSE END AS deceased_indicator,
       last_name, first_name, dob, gender, address, owns_car, job_title, job_industry_category, wealth_segment
FROM shoppers
