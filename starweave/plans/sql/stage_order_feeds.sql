SELECT * FROM staged
