-- Names (outer white space removed, lower-cased) held by two or more tutor ids.
SELECT lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS first_name_norm,
       lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS last_name_norm,
       count(DISTINCT id) AS tutors, list_sort(list(DISTINCT id)) AS tutor_ids
FROM tutors WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2
