-- The notes with text of screened people.
SELECT note_id, person_id, note_date::TIMESTAMP AS note_date, note_class_concept_id, note_title, note_text,
       visit_occurrence_id
FROM note SEMI JOIN pre_cohort USING (person_id)
WHERE note_text IS NOT NULL
