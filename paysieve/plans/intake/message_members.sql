-- The top-level members of each readable message; of a repeated name the last.
SELECT msg_offset, member.key AS name, member.type AS kind, member.value ->> '$' AS text
FROM ${message_objects}, json_each(object) AS member
QUALIFY row_number() OVER (PARTITION BY msg_offset, member.key ORDER BY member.id DESC) = 1
