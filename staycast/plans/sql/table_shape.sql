SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE accounts))::INT AS n_columns FROM accounts
