WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windowed AS (
    SELECT doc_id, place, if(count(*) OVER ahead = 5, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated AS (
    SELECT doc_id FROM (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS repeats FROM windowed)
    QUALIFY bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING)
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM repeated r WHERE r.doc_id = t.doc_id) AS n_repeat_words
    FROM texts t
), ledger AS (
    SELECT *, (if(n_words < 10, 1, 0) + if(100 * n_repeat_words > 20 * n_words, 2, 0)
               + if(100 * n_symbols > 10 * n_words, 4, 0) + if(100 * n_capitals > 40 * word_chars, 8, 0)
               + if(100 * n_dup_lines > 30 * n_lines, 16, 0)
               + if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 32, 0))::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failure_bits % 4 > 0 AS base_failed,
       failure_bits IN (0, 16, 32) AS kept, failure_bits, 2 AS policy_version
FROM ledger
