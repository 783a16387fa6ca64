SELECT *, coalesce(lower(rtrim(flag, ' ' || chr(13))) = 'abnormal', false) AS is_abnormal
FROM lab_events
