SELECT * FROM bi_delivery_satisfaction
