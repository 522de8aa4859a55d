WITH numbered AS (SELECT row_number() OVER (ORDER BY "Id" ASC NULLS FIRST, "IsDeleted" ASC NULLS FIRST, "MasterRecordId" ASC NULLS FIRST, "AccountId" ASC NULLS FIRST, "LastName" ASC NULLS FIRST, "FirstName" ASC NULLS FIRST, "Salutation" ASC NULLS FIRST, "MiddleName" ASC NULLS FIRST, "Suffix" ASC NULLS FIRST, "Name" ASC NULLS FIRST, "OtherStreet" ASC NULLS FIRST, "OtherCity" ASC NULLS FIRST, "OtherState" ASC NULLS FIRST, "OtherPostalCode" ASC NULLS FIRST, "OtherCountry" ASC NULLS FIRST, "OtherStateCode" ASC NULLS FIRST, "OtherCountryCode" ASC NULLS FIRST, "OtherLatitude" ASC NULLS FIRST, "OtherLongitude" ASC NULLS FIRST, "OtherGeocodeAccuracy" ASC NULLS FIRST, "OtherAddress" ASC NULLS FIRST, "MailingStreet" ASC NULLS FIRST, "MailingCity" ASC NULLS FIRST, "MailingState" ASC NULLS FIRST, "MailingPostalCode" ASC NULLS FIRST, "MailingCountry" ASC NULLS FIRST, "MailingStateCode" ASC NULLS FIRST, "MailingCountryCode" ASC NULLS FIRST, "MailingLatitude" ASC NULLS FIRST, "MailingLongitude" ASC NULLS FIRST, "MailingGeocodeAccuracy" ASC NULLS FIRST, "MailingAddress" ASC NULLS FIRST, "Phone" ASC NULLS FIRST, "Fax" ASC NULLS FIRST, "MobilePhone" ASC NULLS FIRST, "HomePhone" ASC NULLS FIRST, "OtherPhone" ASC NULLS FIRST, "AssistantPhone" ASC NULLS FIRST, "ReportsToId" ASC NULLS FIRST, "Email" ASC NULLS FIRST, "Title" ASC NULLS FIRST, "Department" ASC NULLS FIRST, "AssistantName" ASC NULLS FIRST, "LeadSource" ASC NULLS FIRST, "Birthdate" ASC NULLS FIRST, "Description" ASC NULLS FIRST, "OwnerId" ASC NULLS FIRST, "HasOptedOutOfEmail" ASC NULLS FIRST, "HasOptedOutOfFax" ASC NULLS FIRST, "DoNotCall" ASC NULLS FIRST, "ActionCadenceId" ASC NULLS FIRST, "ActionCadenceAssigneeId" ASC NULLS FIRST, "ActionCadenceState" ASC NULLS FIRST, "ScheduledResumeDateTime" ASC NULLS FIRST, "ActiveTrackerCount" ASC NULLS FIRST, "CreatedDate" ASC NULLS FIRST, "CreatedById" ASC NULLS FIRST, "LastModifiedDate" ASC NULLS FIRST, "LastModifiedById" ASC NULLS FIRST, "SystemModstamp" ASC NULLS FIRST, "LastActivityDate" ASC NULLS FIRST, "LastCURequestDate" ASC NULLS FIRST, "LastCUUpdateDate" ASC NULLS FIRST, "LastViewedDate" ASC NULLS FIRST, "LastReferencedDate" ASC NULLS FIRST, "EmailBouncedReason" ASC NULLS FIRST, "EmailBouncedDate" ASC NULLS FIRST, "IsEmailBounced" ASC NULLS FIRST, "PhotoUrl" ASC NULLS FIRST, "Jigsaw" ASC NULLS FIRST, "JigsawContactId" ASC NULLS FIRST, "FirstCallDateTime" ASC NULLS FIRST, "FirstEmailDateTime" ASC NULLS FIRST, "Pronouns" ASC NULLS FIRST, "GenderIdentity" ASC NULLS FIRST, "ActivityMetricId" ASC NULLS FIRST, "ContactSource" ASC NULLS FIRST, "TitleType" ASC NULLS FIRST, "DepartmentGroup" ASC NULLS FIRST, "BuyerAttributes" ASC NULLS FIRST, "pi__Needs_Score_Synced__c" ASC NULLS FIRST, "pi__Pardot_Last_Scored_At__c" ASC NULLS FIRST, "pi__campaign__c" ASC NULLS FIRST, "pi__comments__c" ASC NULLS FIRST, "pi__conversion_date__c" ASC NULLS FIRST, "pi__conversion_object_name__c" ASC NULLS FIRST, "pi__conversion_object_type__c" ASC NULLS FIRST, "pi__created_date__c" ASC NULLS FIRST, "pi__first_activity__c" ASC NULLS FIRST, "pi__first_search_term__c" ASC NULLS FIRST, "pi__first_search_type__c" ASC NULLS FIRST, "pi__first_touch_url__c" ASC NULLS FIRST, "pi__grade__c" ASC NULLS FIRST, "pi__last_activity__c" ASC NULLS FIRST, "pi__notes__c" ASC NULLS FIRST, "pi__pardot_hard_bounced__c" ASC NULLS FIRST, "pi__score__c" ASC NULLS FIRST, "pi__url__c" ASC NULLS FIRST, "pi__utm_campaign__c" ASC NULLS FIRST, "pi__utm_content__c" ASC NULLS FIRST, "pi__utm_medium__c" ASC NULLS FIRST, "pi__utm_source__c" ASC NULLS FIRST, "pi__utm_term__c" ASC NULLS FIRST, "Last_Funded__c" ASC NULLS FIRST, "Last_Reassign_Date__c" ASC NULLS FIRST, "Last_Refresh_Date__c" ASC NULLS FIRST, "Last_Submission__c" ASC NULLS FIRST, "Loan_Submissions_All_Time__c" ASC NULLS FIRST, "NMLS_ID__c" ASC NULLS FIRST, "Ownership_Lock_Date__c" ASC NULLS FIRST, "Submissions_Last_30__c" ASC NULLS FIRST, "Type__c" ASC NULLS FIRST, "nvb_Email_Flags__c" ASC NULLS FIRST, "nvb_Email_Result__c" ASC NULLS FIRST, "nvb_Email_Status__c" ASC NULLS FIRST, "nvb_Last_Email_Check__c" ASC NULLS FIRST, "Ownership_Status__c" ASC NULLS FIRST, "nvb_Email_Check__c" ASC NULLS FIRST, "Broker_Approved_Date__c" ASC NULLS FIRST, "Do_Not_Email__c" ASC NULLS FIRST, "Modex_12_Months_Average_Monthly__c" ASC NULLS FIRST, "Modex_12_Months_Average__c" ASC NULLS FIRST, "Modex_12_Months_Count__c" ASC NULLS FIRST, "Modex_12_Months_Sum__c" ASC NULLS FIRST, "Modex_Branch_NMLS_Id__c" ASC NULLS FIRST, "Modex_Company_NMLS_Id__c" ASC NULLS FIRST, "Modex_Company_Name__c" ASC NULLS FIRST, "Modex_Company_Website__c" ASC NULLS FIRST, "Modex_Current_Job__c" ASC NULLS FIRST, "Modex_Employer_Name__c" ASC NULLS FIRST, "Modex_Facebook__c" ASC NULLS FIRST, "Modex_Financial_Services_History__c" ASC NULLS FIRST, "Modex_ID__c" ASC NULLS FIRST, "Modex_Jobs_within_10_years__c" ASC NULLS FIRST, "Modex_Linkedin__c" ASC NULLS FIRST, "Modex_Office_Phone__c" ASC NULLS FIRST, "Modex_Other_Email__c" ASC NULLS FIRST, "Modex_Other_Phone__c" ASC NULLS FIRST, "Modex_Personal_Email__c" ASC NULLS FIRST, "Modex_Score__c" ASC NULLS FIRST, "Modex_Transaction_Summary__c" ASC NULLS FIRST, "Modex_Twitter__c" ASC NULLS FIRST, "Modex_Type__c" ASC NULLS FIRST, "Modex_URL__c" ASC NULLS FIRST, "Modex_Work_Email__c" ASC NULLS FIRST, "Modex_Zillow__c" ASC NULLS FIRST, "Funded_Last_365__c" ASC NULLS FIRST, "pi_Weekly_Greeting__c" ASC NULLS FIRST, "Capitalization_Issue__c" ASC NULLS FIRST, "Phone_Check__c" ASC NULLS FIRST, "Primary_Campaign__c" ASC NULLS FIRST, "Connects__c" ASC NULLS FIRST, "Last_Connect__c" ASC NULLS FIRST, "Non_QM_Avg_Loan_Last_12__c" ASC NULLS FIRST, "Non_QM_Percent_of_Total__c" ASC NULLS FIRST, "Non_QM_Units_Last_12__c" ASC NULLS FIRST, "Non_QM_Volume_Last_12__c" ASC NULLS FIRST, "Lexi_s_Thoughts__c" ASC NULLS FIRST, "Lexi_Score_Number__c" ASC NULLS FIRST, "Case_Safe_ID__c" ASC NULLS FIRST, "Submissions_Last_365__c" ASC NULLS FIRST, "Volume_Rank_LO__c" ASC NULLS FIRST, "Volume_Score_Loan_Originator__c" ASC NULLS FIRST, "Volume_Last_365__c" ASC NULLS FIRST, "Dialpad__IsCreatedFromDialpad__c" ASC NULLS FIRST, "Dialpad__Powerdialer_Assigned_List__c" ASC NULLS FIRST, "Dialpad__Powerdialer_Dialed_List__c" ASC NULLS FIRST, "Dialpad__Powerdialer_Last_Dialed_via__c" ASC NULLS FIRST, "Dialpad__Timezone__c" ASC NULLS FIRST, "Dialpad__TotalNumberOfTimesDialed__c" ASC NULLS FIRST, "Distance__c" ASC NULLS FIRST, "Zoho_LO_ID__c" ASC NULLS FIRST, "Last_Score_Calculation_Date__c" ASC NULLS FIRST, "LexiScoreVersion__c" ASC NULLS FIRST, "Top_Lender__c" ASC NULLS FIRST, "Top_Lender_Volume__c" ASC NULLS FIRST, "Pull_Through__c" ASC NULLS FIRST, "epbLexiScore__c" ASC NULLS FIRST, "Follow_Up_Date__c" ASC NULLS FIRST, "Powerdial__c" ASC NULLS FIRST, "Total_Funded__c" ASC NULLS FIRST, "Total_Funded_Units__c" ASC NULLS FIRST, "Total_Submissions__c" ASC NULLS FIRST, "Knowledge_Rating__c" ASC NULLS FIRST, "Preparedness_Rating__c" ASC NULLS FIRST, "Responsiveness_Rating__c" ASC NULLS FIRST, "MCAE_Company_Name__c" ASC NULLS FIRST) AS ordinal, Id FROM contact_export),
chunked AS (SELECT ordinal, Id, CAST((ordinal - 1) // 10000 + 1 AS INTEGER) AS chunk FROM numbered),
manifest AS (
  SELECT printf('contacts_chunk_%03d.csv', chunk) AS chunk_file, chunk, count(*) AS row_count,
    arg_min_null(Id, ordinal) AS first_id, arg_max_null(Id, ordinal) AS last_id
  FROM chunked GROUP BY chunk
)
SELECT CAST(sum(row_count) AS BIGINT) AS rows, CAST(count(*) AS INTEGER) AS chunks,
  CAST(count(*) FILTER (WHERE row_count = 10000) AS INTEGER) AS full_chunks,
  CAST(arg_max(row_count, chunk) AS BIGINT) AS last_chunk_rows
FROM manifest
