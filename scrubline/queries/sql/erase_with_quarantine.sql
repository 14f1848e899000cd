SELECT if(matched, 'matching', if(well_formed, 'non_matching', 'quarantine')) AS side, raw_line
FROM extended_verdicts
QUALIFY avg((matched OR NOT well_formed)::INT) OVER () < 0.5
