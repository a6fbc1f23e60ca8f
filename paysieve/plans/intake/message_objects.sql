-- The JSON object that each message starts with, in standard quotes; null if there is none.
WITH texts AS (
    -- DuckDB reads invalid bytes as question marks, so the real ones are escaped first.
    SELECT msg_offset,
        replace(decode(replace(value::VARCHAR, '?', '\x5Cu003f')::BLOB, 'replace'), '?', chr(65533))
            AS text
    FROM transaction_messages
), split AS (
    SELECT msg_offset, list_transform(
        regexp_extract_all(text, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"''}]+|.'),
        lambda piece: CASE WHEN piece LIKE '''%'''
            THEN '"' || replace(replace(piece[2:-2], '\''', ''''), '"', '\"') || '"'
            ELSE piece END) AS pieces
    FROM texts
)
SELECT msg_offset, list_filter(
    [array_to_string(pieces[:n], '') FOR n IN range(1, len(pieces) + 1) IF pieces[n] = '}'],
    lambda start: regexp_matches(start, '^\s*\{') AND json_valid(start))[1] AS object
FROM split
