-- Notes that lose only fractions of a second and the difference between empty text and null.
SELECT note_id, person_id, note_date::TIMESTAMP AS note_date, date_trunc('second', note_datetime) AS note_datetime,
       nullif(note_title, '') AS note_title, nullif(note_text, '') AS note_text
FROM note
