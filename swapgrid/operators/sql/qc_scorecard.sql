WITH d AS ({label_distribution}), v AS ({volume_impact}), s AS ({dust_threshold_sweep})
SELECT d.*, v.*,
       list_filter([CASE WHEN v.noise_share_of_volume > 0.5 THEN 'noise_share_above_half' END,
                    CASE WHEN (SELECT count(DISTINCT clean_rate) FROM s) = 1 THEN 'sweep_clean_rate_constant' END],
                   lambda x: x IS NOT NULL) AS caveats
FROM d, v
