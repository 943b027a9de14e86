WITH {eligible}
SELECT * FROM e
