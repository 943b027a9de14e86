WITH {eligible}, {current}
SELECT * FROM cb
