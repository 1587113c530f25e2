SELECT sample_id, ref_id, distance, pct_diff, label, ref_collected_on, runner_up_id, margin, is_tie FROM calls
