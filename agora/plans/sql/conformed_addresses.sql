WITH {conformed}
SELECT * FROM conformed
