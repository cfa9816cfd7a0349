-- Smoothing-1 multinomial scores, probabilities and prediction per validation question.
SELECT Id, label, prediction, prediction_index, scores, probabilities FROM ({{_multinomial_scores}})
