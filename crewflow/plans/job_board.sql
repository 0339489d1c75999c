-- Board rows; each letter at the start or after a space is upper-cased.
SELECT id, customer_name, required_skill, location,
       array_to_string(list_transform(string_split(status, ' '),
                                      lambda w: upper(w[1:1]) || w[2:]), ' ') AS status_label
FROM jobs
ORDER BY id
