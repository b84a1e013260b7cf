SELECT * FROM d_craftsman
