"""Source schemas of the listings provided by the laboratory's API and database.

Timestamps and most numeric values arrive as strings and are parsed by ``assayloom.functions``.
"""

LISTING_SCHEMAS = {
    "lab_users": """
        user_id bigint, first_name string, last_name string, username string, role string, status string,
        created_at string, updated_at string""",
    "patients": """
        patient_id bigint, user_id bigint, first_name string, last_name string, email string,
        date_of_birth string, gender string, current_status string, admission_date string,
        discharge_date string, allergies string""",
    "care_assignments": "doctor_user_id bigint, patient_user_id bigint, active boolean",
    "test_types": """
        test_type_id bigint, name string, unit string, result_type string,
        normal_min string, normal_max string, critical_min string, critical_max string""",
    "lab_orders": """
        arrival_no bigint, order_id bigint, patient_user_id bigint, ordered_by_doctor_id bigint,
        ordered_at string, priority string, status string, notes string""",
    "lab_results": """
        arrival_no bigint, result_id bigint, order_id bigint, test_type_id bigint, performed_by bigint,
        performed_at string, value string, flag string, doctor_reviewed_by bigint, doctor_reviewed_at string,
        publish_status string, published_at string, test_name string, unit string,
        normal_min double, normal_max double, critical_min double, critical_max double, result_type string,
        performed_by_name string, reviewed_by_name string, patient_user_id bigint, ordered_at string,
        order_status string, doctor_name string""",
    "invoices": """
        arrival_no bigint, run_no int, invoice_id bigint, order_id bigint, patient_user_id bigint,
        patient_id bigint, total string, status string, created_at string, updated_at string, paid_at string""",
    "order_requests": """
        request_id bigint, sent_at timestamp_ntz, patient_user_id bigint, priority string,
        test_type_ids array<bigint>, notes string, order_id bigint""",
    "record_patches": """
        patch_id bigint, sent_at timestamp_ntz, entity string, order_id bigint, result_id bigint, user_id bigint,
        status string, role string, value string, flag string, performed_by bigint, publish_status string""",
    "api_payloads": """
        payload_id bigint, run_no int, dataset string, fetched_at timestamp_ntz, http_status int, body string""",
    "archived_results": """
        result_id bigint, order_id bigint, test_name string, value decimal(10,2), unit string, flag string,
        performed_at timestamp_ntz, doctor_reviewed_by string""",
    "students": "id bigint, name string, lastname string, age int, grade string, major string",
}
