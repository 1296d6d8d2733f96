SELECT * FROM product_members
