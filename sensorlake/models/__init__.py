"""Models fitted to the readings: imputation, forecasts, risk, clustering, outliers and calibration."""
