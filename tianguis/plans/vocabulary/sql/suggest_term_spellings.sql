WITH known AS $name_word_index, unknown AS (
    SELECT word, count(*) AS n_searches
    FROM (SELECT unnest(list_distinct(regexp_extract_all($folded_term, '[A-Z0-9]+'))) AS word FROM $logged_searches)
    ANTI JOIN known USING (word)
    GROUP BY word
)
SELECT u.word, n_searches, k.word AS suggestion, levenshtein(u.word, k.word)::INT AS n_edits
FROM unknown u LEFT JOIN known k ON levenshtein(u.word, k.word) <= 2
QUALIFY row_number() OVER (PARTITION BY u.word ORDER BY n_edits, n_establishments DESC, k.word) = 1
