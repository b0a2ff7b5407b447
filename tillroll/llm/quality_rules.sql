-- Figures of every text and the verdict of its own rules and of the lines common to its host.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, words[place], words[place + 1], words[place + 2]) AS times
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS place FROM texts)
),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM windows, (SELECT unnest([0, 1, 2]) AS step) WHERE times > 1 GROUP BY doc_id
),
lines AS (
    SELECT doc_id, source, line, trim(regexp_replace(regexp_replace(lower(line), '[0-9]', '0', 'g'), '[\x20\x09-\x0D]+', ' ', 'g')) AS plain
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
common AS (SELECT source, plain FROM lines GROUP BY ALL HAVING count(DISTINCT doc_id) > 50),
shares AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, sum(length(line)) AS chars,
           coalesce(sum(length(line)) FILTER (common.plain IS NOT NULL), 0) AS common_chars
    FROM lines LEFT JOIN common ON lines.plain = common.plain AND lines.source IS NOT DISTINCT FROM common.source
    GROUP BY doc_id
),
figures AS (
    SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
           length(text) - length(regexp_replace(text, '[#*$%&|<>]', '', 'g')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(common_chars, 0)::BIGINT AS common_chars, coalesce(chars, 0) AS chars
    FROM texts LEFT JOIN repeated USING (doc_id) LEFT JOIN shares USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, common_chars,
       NOT (n_words < 50 OR 100 * n_repeat_words > 50 * n_words) AND 2 * common_chars <= chars AS kept
FROM figures
