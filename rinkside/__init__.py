"""Ice hockey game forecasting on Spark: feed ingestion, pre-game features and model evaluation."""
