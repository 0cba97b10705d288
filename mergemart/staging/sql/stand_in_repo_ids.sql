-- The low 31 bits of the CRC-32 of every repository name, bit by bit; 3988292384 is the polynomial.
SELECT
    full_name,
    xor(
        list_reduce(
            [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(full_name), '..')],
            lambda crc, byte: list_reduce(
                range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte)
            ),
            4294967295
        ),
        4294967295
    ) & 2147483647 AS stand_in_id
FROM (SELECT repo_full_name AS full_name FROM raw_pull_requests UNION SELECT owner || '/' || repo FROM pr_payloads)
