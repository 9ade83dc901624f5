-- Reference result of normalized_products, in DuckDB SQL over the tables as views of the same name.
SELECT product_id, brand, product_class, product_line, product_size FROM products
