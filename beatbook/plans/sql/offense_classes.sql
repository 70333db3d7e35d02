-- The categories that the business rules name. Any other is LOW and has neither flag.
FROM (VALUES
    ('ARSON', false, true, 'HIGH'),
    ('ASSAULT', true, false, 'HIGH'),
    ('BATTERY', true, false, 'HIGH'),
    ('BURGLARY', false, true, 'MEDIUM'),
    ('CRIM SEXUAL ASSAULT', true, false, 'CRITICAL'),
    ('CRIMINAL DAMAGE', false, true, 'MEDIUM'),
    ('DECEPTIVE PRACTICE', false, true, 'LOW'),
    ('HOMICIDE', true, false, 'CRITICAL'),
    ('KIDNAPPING', true, false, 'CRITICAL'),
    ('MOTOR VEHICLE THEFT', false, true, 'MEDIUM'),
    ('OFFENSE INVOLVING CHILDREN', true, false, 'MEDIUM'),
    ('ROBBERY', true, true, 'HIGH'),
    ('THEFT', false, true, 'LOW')
) AS classes (listed, violent, property, severity)
