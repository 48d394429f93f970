"""Data-parallel training of small neural networks on Spark. MLlib has no ReLU, Adam or recurrent layers."""
