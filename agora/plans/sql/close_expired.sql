WITH {eligible}, {sweep}
SELECT * FROM swept
