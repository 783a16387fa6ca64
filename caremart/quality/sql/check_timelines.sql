-- uses: ordered_admissions
WITH spells AS (
    SELECT 'icu_stays' AS source, row_id, subject_id, hadm_id, in_time, out_time FROM icu_stays
    UNION ALL
    SELECT 'transfers', row_id, subject_id, hadm_id, in_time, out_time FROM transfers
)
SELECT 'admissions' AS source, row_id, 'ends_before_start' AS rule, subject_id
    FROM admissions WHERE disch_time < admit_time
UNION ALL SELECT source, row_id, 'ends_before_start', subject_id
    FROM spells WHERE out_time < in_time
UNION ALL SELECT feed, row_id, 'ends_before_start', subject_id
    FROM icu_events WHERE end_time < event_time
UNION ALL SELECT 'admissions', row_id, 'overlaps_next', subject_id
    FROM ordered_admissions WHERE next_admit_time < disch_time
UNION ALL SELECT source, s.row_id, 'outside_admission', s.subject_id
    FROM spells s JOIN admissions USING (hadm_id) WHERE in_time < admit_time OR in_time > disch_time
UNION ALL SELECT feed, e.row_id, 'outside_stay', e.subject_id
    FROM icu_events e JOIN icu_stays USING (icu_stay_id)
    WHERE event_time < in_time OR event_time > out_time
UNION ALL SELECT feed, e.row_id, 'other_patient', e.subject_id
    FROM icu_events e JOIN icu_stays s USING (icu_stay_id) WHERE e.subject_id <> s.subject_id
