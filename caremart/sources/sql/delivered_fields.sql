-- The fields of each delivered file, by position.
SELECT * FROM (VALUES
    ('CAREGIVERS.csv', 1, 'row_id', 'id', true, NULL),
    ('CAREGIVERS.csv', 2, 'cg_id', 'id', true, NULL),
    ('CAREGIVERS.csv', 3, 'label', 'text', false, 15),
    ('CAREGIVERS.csv', 4, 'description', 'text', false, 30),
    ('SERVICES.csv', 1, 'row_id', 'id', true, NULL),
    ('SERVICES.csv', 2, 'subject_id', 'id', true, NULL),
    ('SERVICES.csv', 3, 'hadm_id', 'id', true, NULL),
    ('SERVICES.csv', 4, 'transfer_time', 'time', true, NULL),
    ('SERVICES.csv', 5, 'prev_service', 'text', false, 20),
    ('SERVICES.csv', 6, 'curr_service', 'text', false, 20),
    ('LAB_EVENTS.csv', 1, 'row_id', 'id', true, NULL),
    ('LAB_EVENTS.csv', 2, 'patient_id', 'id', true, NULL),
    ('LAB_EVENTS.csv', 3, 'admission_id', 'id', false, NULL),
    ('LAB_EVENTS.csv', 4, 'item_id', 'id', true, NULL),
    ('LAB_EVENTS.csv', 5, 'chart_time', 'time', false, NULL),
    ('LAB_EVENTS.csv', 6, 'value', 'text', false, 200),
    ('LAB_EVENTS.csv', 7, 'value_num', 'number', false, NULL),
    ('LAB_EVENTS.csv', 8, 'value_uom', 'text', false, 20),
    ('LAB_EVENTS.csv', 9, 'flag', 'text', false, 20)
) AS t (file_name, field_no, column_name, kind, is_required, width)
