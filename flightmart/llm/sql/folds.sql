-- A document is held out if the CRC-32 of its id, worked out here bit by bit, leaves 2 modulo 7.
SELECT doc_id, xor(register, 4294967295) % 7 = 2 AS held_out
FROM (
    SELECT
        doc_id,
        list_reduce(
            list_transform(
                range(8 * length(doc_id::TEXT)),
                lambda place: (ascii((doc_id::TEXT)[place // 8 + 1])::BIGINT >> (place % 8)) & 1
            ),
            lambda state, next: xor(state >> 1, (xor(state, next) & 1) * 3988292384),
            4294967295
        ) AS register
    FROM documents
)
