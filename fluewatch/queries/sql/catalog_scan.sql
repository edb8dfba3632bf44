SELECT signal_no, signal_name, customer_id, signal_type, category_id FROM t_signal
