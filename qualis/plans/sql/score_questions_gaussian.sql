-- Gaussian prediction per distinct validation question.
SELECT Id, label, prediction, prediction_index FROM ({{_gaussian_predictions}})
