-- The stays of known patients and admissions that begin in the calendar.
SELECT s.*, a.hospital_expire_flag, date_diff('hour', in_time, out_time) AS icu_hours
FROM icu_stays s JOIN admissions a USING (hadm_id)
WHERE s.subject_id IN (SELECT subject_id FROM patients) AND year(in_time) BETWEEN 2001 AND 2013
