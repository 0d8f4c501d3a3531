-- Each column's type, whether it is required, and its greatest length.
SELECT * FROM (VALUES
    ('telemetry', 'uniqueid', 'text', true, 8),
    ('telemetry', 'timestamp', 'time', true, NULL),
    ('telemetry', 'bus_id', 'bigint', true, NULL),
    ('telemetry', 'heading', 'int', false, NULL),
    ('telemetry', 'speed', 'int', false, NULL),
    ('telemetry', 'lon', 'double', true, NULL),
    ('telemetry', 'lat', 'double', true, NULL),
    ('telemetry', 'direction', 'int', false, NULL),
    ('telemetry', 'gosnum', 'text', false, 255),
    ('telemetry', 'bortnum', 'text', false, 255),
    ('telemetry', 'probeg', 'int', false, NULL),
    ('telemetry', 'upload_date', 'time', true, NULL),
    ('cities', 'id', 'bigint', true, NULL),
    ('cities', 'name', 'text', true, 255),
    ('routes', 'id', 'bigint', true, NULL),
    ('routes', 'name', 'text', true, 255),
    ('routes', 'type', 'text', false, 255),
    ('routes', 'city_id', 'bigint', true, NULL)
) AS rules(table_name, column_name, kind, required, max_length)
