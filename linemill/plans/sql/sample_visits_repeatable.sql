-- uses: visits
SELECT line_id, visitor, rtrim(line, ',') AS line FROM visits
WHERE minutes_early IS NOT NULL AND ('0x' || md5('42:' || visitor)[1:8])::BIGINT < 0.1 * 4294967296
