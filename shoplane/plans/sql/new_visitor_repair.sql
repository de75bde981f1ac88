-- uses: events
SELECT log_offset, mid, ts, day, is_new_raw, is_new FROM repaired
