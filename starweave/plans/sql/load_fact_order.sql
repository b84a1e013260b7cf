SELECT * FROM f_order
