-- Labelled validation questions predicted wrongly, with the score margin of the mistake.
WITH s AS ({{_multinomial_scores}})
SELECT Id, Title, label, prediction, scores[prediction_index + 1] - scores[label_index + 1] AS margin
FROM s WHERE label IS NOT NULL AND prediction <> label
