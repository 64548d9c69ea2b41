-- One row per stored term with a finite phi.
SELECT * FROM (SELECT * EXCLUDE (terms), unnest(terms, recursive := true) FROM explanations) WHERE isfinite(phi)
