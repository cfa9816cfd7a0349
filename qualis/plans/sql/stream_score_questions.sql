-- Predictions of every distinct validation question (the streamed result equals the batch scoring).
SELECT Id, label, prediction, prediction_index FROM ({{_multinomial_scores}})
