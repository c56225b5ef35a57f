-- Per year key, the summary text MinMaxAvgWritable{min=..., max=..., avg=...}.
SELECT year, 'MinMaxAvgWritable{min=' || min_temp || ', max=' || max_temp || ', avg=' || avg_text || '}' AS summary
FROM ({yearly_temperature_stats})
