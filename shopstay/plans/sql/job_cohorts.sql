-- Reference result of job_cohorts, in DuckDB SQL over the tables as views of the same name.
SELECT customer_id, first_name, last_name, job_title, job_industry_category FROM shoppers
WHERE job_industry_category = 'IT' AND starts_with(job_title, 'Senior') AND (2019 - year(dob) - CASE WHEN 1 < month(dob) OR (1 = month(dob) AND 1 < day(dob)) THEN 1 ELSE 0 END) > 35
UNION ALL
SELECT customer_id, first_name, last_name, job_title, job_industry_category FROM shoppers
WHERE job_industry_category = 'Financial Services' AND starts_with(job_title, 'Lead') AND (2019 - year(dob) - CASE WHEN 1 < month(dob) OR (1 = month(dob) AND 1 < day(dob)) THEN 1 ELSE 0 END) > 35
